import sys

from tablesync.cli import main

sys.exit(main())

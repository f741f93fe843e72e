import sys

from flagfall.cli import main

sys.exit(main())

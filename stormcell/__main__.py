import sys

from stormcell.cli import main

sys.exit(main())

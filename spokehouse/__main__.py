import sys

from spokehouse.cli import main

sys.exit(main())

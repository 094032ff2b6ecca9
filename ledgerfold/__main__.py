import sys

from ledgerfold.cli import main

sys.exit(main())

import sys

from tallyweave.cli import main

sys.exit(main())

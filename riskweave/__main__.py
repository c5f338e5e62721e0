import sys

from riskweave.cli import main

sys.exit(main())

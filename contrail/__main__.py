"""``python -m contrail <command> ...`` runs the command line of ``contrail.cli``."""

import sys

from contrail.cli import main

sys.exit(main())

"""``python -m shiftbridge``: see ``shiftbridge.cli``."""

import sys

from shiftbridge.cli import main

sys.exit(main())

"""Run `python -m claimguard <command>`; see claimguard.plans.cli."""

import sys

from claimguard.plans.cli import main

sys.exit(main())

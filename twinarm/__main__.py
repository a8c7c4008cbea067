"""Entry point for `python -m twinarm` and `spark-submit`."""

import sys

from twinarm.cli import main

sys.exit(main())

"""Entry point for ``python -m cladewise``. This file can also be passed to ``spark-submit``."""

import sys

from cladewise.cli import main

sys.exit(main())

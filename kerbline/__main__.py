"""Entry point for `python -m kerbline`; can also be passed to `spark-submit`."""

import sys

from kerbline.cli import main

sys.exit(main())

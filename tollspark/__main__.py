"""``python -m tollspark``: run one named job (see :mod:`tollspark.cli`)."""

import sys

from tollspark.cli import main

sys.exit(main())

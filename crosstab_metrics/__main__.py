import sys

from crosstab_metrics.cli import main

sys.exit(main())

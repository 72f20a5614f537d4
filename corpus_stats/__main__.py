"""CLI entry point. Run ``python -m corpus_stats`` or pass this file to ``spark-submit``."""

import sys

from corpus_stats.cli import main

sys.exit(main())

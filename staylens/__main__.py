"""Entry point for `python -m staylens` and for spark-submit."""

from staylens.cli import main

raise SystemExit(main())

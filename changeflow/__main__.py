"""Run the CLI with `python -m changeflow`, or pass this file to `spark-submit`."""

from changeflow.cli import main

raise SystemExit(main())

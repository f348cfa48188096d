"""Entry point for `python -m starsmith` and `spark-submit`."""

from starsmith.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

"""Entry point for `python -m lendgauge` and for spark-submit."""

from lendgauge.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m riskweir` and for spark-submit."""

from riskweir.cli import main

if __name__ == "__main__":
    main()

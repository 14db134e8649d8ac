"""Entry point for ``python -m prizeledger`` and ``spark-submit``."""

from prizeledger.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for ``python -m pricewatch`` and ``spark-submit``."""

from pricewatch.cli import main

if __name__ == "__main__":
    main()

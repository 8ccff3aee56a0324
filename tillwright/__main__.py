"""CLI entry point. Run with ``python -m tillwright``, or pass this file to ``spark-submit``."""

from tillwright.cli import main

if __name__ == "__main__":
    main()

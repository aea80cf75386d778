"""Entry point for ``python -m pairday`` and ``spark-submit``."""

from pairday.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m pairday.llm`` and ``spark-submit``."""

from pairday.llm.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m prodrome`` and ``spark-submit``."""

from prodrome.cli import main

if __name__ == "__main__":
    main()

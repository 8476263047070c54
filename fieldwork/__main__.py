"""Entry point for ``python -m fieldwork`` and ``spark-submit``."""

from fieldwork.cli import main

if __name__ == "__main__":
    main()

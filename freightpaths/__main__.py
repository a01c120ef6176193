"""Entry point for ``python -m freightpaths`` and ``spark-submit``."""

from freightpaths.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m mainstreet`` and ``spark-submit``."""

from mainstreet.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m picturemill`` and ``spark-submit``."""

from picturemill.cli import main

if __name__ == "__main__":
    main()

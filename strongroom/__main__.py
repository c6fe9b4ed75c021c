"""Entry point for ``python -m strongroom`` and for ``spark-submit``."""

from strongroom.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m amberline`` and ``spark-submit``."""

from amberline.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m playtally``. This file can also be passed to ``spark-submit``."""

from playtally.cli import main

if __name__ == "__main__":
    main()

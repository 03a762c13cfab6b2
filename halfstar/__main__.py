"""CLI entry point, for ``python -m halfstar`` or as the script passed to ``spark-submit``."""

from halfstar.cli import main

if __name__ == "__main__":
    main()

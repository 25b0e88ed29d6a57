"""Entry point for ``python -m filedrop``."""

from filedrop.cli import main

if __name__ == "__main__":
    main()

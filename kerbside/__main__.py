"""Entry point for ``python -m kerbside``. See ``kerbside.cli``."""

from kerbside.cli import main

if __name__ == "__main__":
    main()

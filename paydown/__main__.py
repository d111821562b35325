"""Entry point for ``python -m paydown``."""

from paydown.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

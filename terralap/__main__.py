"""CLI entry point for ``python -m terralap``."""

from terralap.cli import main

if __name__ == "__main__":
    main()

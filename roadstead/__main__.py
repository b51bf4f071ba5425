"""CLI entry point for ``python -m roadstead``."""

from roadstead.cli import main

raise SystemExit(main())

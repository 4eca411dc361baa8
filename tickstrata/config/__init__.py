"""Paths to the bundled config files. To customize one, copy it, edit the copy, and pass its path."""

from pathlib import Path

DESCRIPTIONS_PATH = str(Path(__file__).with_name("descriptions.toml"))
STANDARD_CHECKS_PATH = str(Path(__file__).with_name("standard_checks.toml"))
LENIENT_CHECKS_PATH = str(Path(__file__).with_name("lenient_checks.toml"))

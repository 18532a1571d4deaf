"""Spark jobs that build a validated data mart from illness and hospital-capacity feeds."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())

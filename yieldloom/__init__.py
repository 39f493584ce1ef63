"""Clean, store and analyse wide, irregularly sampled sensor data with pass/fail outcomes on Spark."""

from yieldloom.config import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"

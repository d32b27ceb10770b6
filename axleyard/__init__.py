"""Load, snapshot, publish and denormalise vehicle and product catalogs on Spark."""

__version__ = "0.1.0"

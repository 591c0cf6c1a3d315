"""Customer-campaign analytics on Spark: load, audit, curate, publish and analyse customer exports."""

__version__ = "0.1.0"

"""Quality-gated batch and streaming jobs for taxi-meter trips and factory sensor readings."""

__version__ = "0.2.0"

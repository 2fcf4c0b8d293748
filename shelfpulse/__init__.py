"""Product health analytics over a catalogue and its customer reviews, on Apache Spark."""

__version__ = "0.1.0"

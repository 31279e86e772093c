"""Governed finance KPIs on Spark for a business that sells hardware and a monthly membership."""

__version__ = "0.1.0"

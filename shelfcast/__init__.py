"""Daily demand forecasting on Spark for products that sell intermittently."""

__version__ = "0.1.0"

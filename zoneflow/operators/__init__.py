"""DataFrame -> DataFrame operators for cleaning, zoning, panel, features, forecasting and serving."""

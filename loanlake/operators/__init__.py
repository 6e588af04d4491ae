"""Query logic: DataFrame -> DataFrame functions, one module per data flow."""

"""Price and exchange rate models; each job saves its model and reports evaluation metrics."""

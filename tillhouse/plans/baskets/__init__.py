"""Market basket analysis: products ordered together and their co-purchase network."""

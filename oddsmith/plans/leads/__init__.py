"""Lead conversion prediction for course sales, and evaluation of the seller's lead score."""

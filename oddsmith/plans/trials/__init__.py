"""Trial-to-paid conversion prediction."""

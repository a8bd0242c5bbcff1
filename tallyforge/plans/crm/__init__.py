"""Field sales analytics: sales rankings, call-prescription correlation and doctor targeting."""

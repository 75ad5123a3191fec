"""The health-insurance warehouse built from the operators: staging, star, measures, reports."""

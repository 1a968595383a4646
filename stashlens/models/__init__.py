"""Machine learning and probabilistic models of saving behaviour, fitted on the cluster."""

"""Read clinical input data and store results."""

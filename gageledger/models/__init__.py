"""Models trained on the calibration history."""

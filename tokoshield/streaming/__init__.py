"""The live fraud detector and the monitors built on its output."""

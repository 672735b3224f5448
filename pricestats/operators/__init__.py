"""Survey stages as DataFrame -> DataFrame functions."""

"""Admission analytics by population, diagnosis, facility, cost, patient and geography."""

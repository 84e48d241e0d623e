"""Tables, settings, build pipeline and prediction tasks for the ICU and chest X-ray database."""

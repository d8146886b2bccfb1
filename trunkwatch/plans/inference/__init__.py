"""Entity model inference on notes, and model performance monitoring."""

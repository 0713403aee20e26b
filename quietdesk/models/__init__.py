"""Language model backends for generating recommendations: a custom model, a chat endpoint, or log replay."""

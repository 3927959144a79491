"""Operations of a training-data pipeline over document tables: counting, scanning, scoring, de-duplication."""

"""jobpulse: vacancy analytics on Spark.

Classifies job postings into professions by keywords in their titles and builds
reports on them: vacancy counts and salaries per city and profession split by
experience and work schedule, the most requested skills, and the data-quality,
currency, streaming and graph jobs around them. Every operator is a function
from DataFrame to DataFrame; reading and writing happen at the edges.
"""

__version__ = "0.1.0"

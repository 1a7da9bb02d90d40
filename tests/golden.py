"""A tiny, hand-checked set of exports, written as CSV files for end-to-end tests.

The names, codes and values are made up for the tests.
"""

from __future__ import annotations

import os

PROJECTS_CSV = """project_name,project_code,study_name,study_code,study_cohort_name,study_cohort_code,disease_name,project_manager_name
Alder,P1,North,S1,North Cases,CAS,Flu,"ada "
Alder,P1,North,S1,North Controls,CTL,Healthy,
Birch,P2,North,S1,North Cases,CAS,Flu,kim
Birch,P2,North,S1,North Cases,CAS,Flu,kim
Cedar,,South,S2,South Cases,CAS,Flu,kim
"""

SUBJECTS_CSV = """sample_id,subject_id,project_code,study_code,study_cohort_code,type
1,10,P1,S1,CAS,plasma
2,10,P1,S1,CAS,plasma
3,11,P1,S1,CAS,tissue
4,12,P1,S1,CTL,plasma
5,13,P2,S1,CAS,plasma
6,14,P9,S1,CAS,plasma
7,,P1,S1,CAS,plasma
8,15,P2,S1,CAS,plasma
"""

SAMPLES_CSV = """sample_id,Cancer Detected (Yes/No),detection_value,sample_quality,sample_quality_minimum_threshold,Sample Status,fail_reason,date_of_run
1,Yes,0.8,0.9,0.5,Finished,,2024-01-05
1,Yes,0.8,0.9,0.5,Finished,,2024-01-05
2,Yes, 0.2 ,0.4,0.5,finished,,2024-01-06
3,Yes,1,0.7,0.5,Finished,,2024-01-06
4,NA,n.d.,,0.5,,,
5,No,0,0.1,0.5,Failed,low quality,2024-01-02
6,Yes,0.6,0.9,0.5,bogus,,2024-01-09
7,No,0.3,0.9,0.5,Running,,2024-01-03
,No,0.3,0.9,0.5,Running,,2024-01-03
"""


def write_exports(folder: str, projects: str = PROJECTS_CSV, subjects: str = SUBJECTS_CSV,
                  samples: str = SAMPLES_CSV) -> dict[str, str]:
    paths = {}
    for name, text in (("projects", projects), ("subjects", subjects), ("samples", samples)):
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(text)
        paths[name] = path
    return paths
